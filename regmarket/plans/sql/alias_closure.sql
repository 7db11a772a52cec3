WITH RECURSIVE walk(alias, current, hops) AS (
    SELECT alias, canonical, 1 FROM maker_aliases
    UNION ALL
    SELECT w.alias, a.canonical, w.hops + 1 FROM walk w JOIN maker_aliases a ON a.alias = w.current
    WHERE w.hops <= (SELECT count(*) FROM maker_aliases) * 2
),
ends AS (SELECT w.alias, w.current, w.hops FROM walk w
         WHERE NOT EXISTS (SELECT 1 FROM maker_aliases a WHERE a.alias = w.current)),
cyc AS (SELECT m.alias FROM maker_aliases m WHERE m.alias NOT IN (SELECT alias FROM ends))
SELECT alias, current AS final, CAST(hops AS INTEGER) AS hops FROM ends
UNION ALL
SELECT c.alias, NULL, CAST((SELECT min(w2.hops) - min(w1.hops) FROM walk w1 JOIN walk w2
                             ON w1.alias = c.alias AND w2.alias = c.alias AND w2.current = w1.current AND w2.hops > w1.hops) AS INTEGER)
FROM cyc c
ORDER BY alias
