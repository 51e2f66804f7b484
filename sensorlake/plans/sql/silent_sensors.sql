SELECT c.id, c.id IN (SELECT id FROM announcements WHERE id IS NOT NULL) AS announced, count(*) AS n_configs
FROM catalog AS c
WHERE c.id <> '' AND c.id NOT IN (SELECT id FROM readings WHERE id IS NOT NULL)
GROUP BY c.id
