-- uses: answers
WITH RECURSIVE rated AS (
    SELECT record_id, score AS overall FROM answers WHERE aspect = 'overall_experience' AND score > 0
), single AS (
    SELECT record_id, overall, aspect FROM answers JOIN rated USING (record_id)
    WHERE score = 1 AND aspect <> 'overall_experience'
), contained AS (
    SELECT record_id, overall, [aspect] AS aspects FROM single
    UNION ALL
    SELECT c.record_id, c.overall, list_append(aspects, aspect)
    FROM contained c JOIN single s ON s.record_id = c.record_id AND aspect > aspects[-1]
)
SELECT array_to_string(aspects, ',') AS complaints, len(aspects)::INT AS set_size, count(*) AS bookings,
       count(*) / (SELECT count(*) FROM rated) AS support, avg((overall = 1)::INT) AS poor_overall_share
FROM contained
GROUP BY aspects
HAVING count(*) * 100 >= (SELECT count(*) FROM rated)
