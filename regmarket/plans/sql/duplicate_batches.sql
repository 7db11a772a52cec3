WITH b AS (SELECT title, batch_id, coalesce(sum("count"), 0) AS units FROM loaded_facts GROUP BY title, batch_id)
SELECT title, CAST(count(*) AS BIGINT) AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       CAST(sum(units) - arg_max(units, batch_id) AS BIGINT) AS extra_units
FROM b GROUP BY title HAVING count(*) >= 2 ORDER BY title
