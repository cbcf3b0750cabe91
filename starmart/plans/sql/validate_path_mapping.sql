-- Each staging column with its mapped JSON path and whether it is usable.
WITH cols(position, column_name) AS (VALUES
  (1, 'artist'), (2, 'auth'), (3, 'firstName'), (4, 'gender'), (5, 'itemInSession'), (6, 'lastName'),
  (7, 'length'), (8, 'level'), (9, 'location'), (10, 'method'), (11, 'page'), (12, 'registration'),
  (13, 'sessionId'), (14, 'song'), (15, 'status'), (16, 'ts'), (17, 'userAgent'), (18, 'userId')
), m AS (SELECT position, COUNT(*) AS n, MIN(path) AS path FROM json_paths GROUP BY position)
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, m.path,
       COALESCE(m.n = 1 AND regexp_full_match(m.path, '\$(\.[A-Za-z_][A-Za-z0-9_]*|\[''[^'']*''\]|\["[^"]*"\]|\[[0-9]+\])*'), FALSE) AS valid
FROM cols c LEFT JOIN m ON m.position = c.position
