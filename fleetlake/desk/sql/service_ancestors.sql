-- Every service paired with itself and with each service that its parent links lead to.
-- uses: current_offerings
WITH RECURSIVE links AS (SELECT name, parent FROM current_offerings WHERE parent != ''),
reach AS (
    SELECT name AS service, name AS ancestor
    FROM (SELECT name FROM current_offerings UNION SELECT parent FROM links)
    UNION
    SELECT service, parent FROM reach JOIN links ON name = ancestor
)
SELECT service, ancestor, name IS NULL AS is_top FROM reach LEFT JOIN links ON name = ancestor
