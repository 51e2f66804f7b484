SELECT DISTINCT id FROM announcements WHERE id IS NOT NULL
