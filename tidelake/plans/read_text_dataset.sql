-- Lines, empty lines and characters per text dataset.
SELECT dataset, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
       sum(length(line)) AS chars
FROM dataset_updates GROUP BY dataset
