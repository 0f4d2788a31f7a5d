-- uses: current_offerings, service_ancestors
SELECT name,
    max(ancestor) FILTER (is_top) AS root_name,
    CASE WHEN bool_or(is_top) THEN count(*) - 1 END::INTEGER AS depth,
    NOT bool_or(is_top) AS cyclic
FROM current_offerings JOIN service_ancestors ON service = name
GROUP BY name
