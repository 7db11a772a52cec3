SELECT l.* FROM loaded_facts l
JOIN (SELECT title, max(batch_id) AS batch_id FROM loaded_facts GROUP BY title) m USING (title, batch_id)
