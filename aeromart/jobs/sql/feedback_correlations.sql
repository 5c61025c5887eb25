-- uses: answers, cabins
SELECT travel_class, a.aspect AS aspect_a, b.aspect AS aspect_b, count(a.score + b.score) AS responses,
       nullif(corr(a.score, b.score), 'NaN'::DOUBLE) AS correlation
FROM answers a JOIN answers b USING (record_id, travel_class) JOIN cabins USING (travel_class)
WHERE a.aspect < b.aspect
GROUP BY ALL
