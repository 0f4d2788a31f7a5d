-- A name spreads only to greater names; the least name of a group thus reaches all of it.
-- uses: latest_outages
WITH RECURSIVE pieces AS (
    SELECT outage_number, regexp_replace(
        unnest(list_append(string_split(u_affected_services, '|'), cmdb_ci)),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
    ) AS service
    FROM latest_outages
),
together AS (
    SELECT DISTINCT one.service, other.service AS partner
    FROM pieces AS one JOIN pieces AS other USING (outage_number)
    WHERE one.service != '' AND other.service != ''
),
spread AS (
    SELECT service AS service_name, service AS label
    FROM together GROUP BY service HAVING service = min(partner)
    UNION
    SELECT partner, label FROM spread JOIN together ON service = service_name WHERE partner > label
)
SELECT service_name, min(label) AS group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM spread
GROUP BY service_name
