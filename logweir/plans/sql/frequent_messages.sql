SELECT message, count(*) AS estimated_entries, (SELECT count(message) FROM logs) AS total_entries
FROM logs
WHERE message IS NOT NULL
GROUP BY message
HAVING 1000 * count(*) >= (SELECT count(message) FROM logs)
