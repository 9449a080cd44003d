-- Review records of one response per place as rows, with their positions.
WITH one AS (
  SELECT place_id, min(body) AS body FROM place_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT'
  GROUP BY place_id
), n AS (
  SELECT place_id, body, CAST(coalesce(json_array_length(body, '$.result.reviews'), 0) AS BIGINT) AS k FROM one
)
SELECT place_id, CAST(i AS INTEGER) AS pos,
       CAST(json_extract(body, '$.result.reviews[' || i || '].time') AS BIGINT) AS time,
       CAST(json_extract(body, '$.result.reviews[' || i || '].rating') AS BIGINT) AS rating,
       json_extract_string(body, '$.result.reviews[' || i || '].text') AS text
FROM n, range(0, n.k) AS r(i)
