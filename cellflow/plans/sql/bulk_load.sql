-- One cell per distinct request id under the key 'row <id>'.
SELECT DISTINCT ON (event_id) 'row ' || CAST(event_id AS VARCHAR) AS row_key, 'cf' AS family, '' AS qualifier,
       url AS value, CAST(0 AS BIGINT) AS ts
FROM access_log
