-- Every appended line with its dataset.
SELECT dataset, line FROM dataset_updates
