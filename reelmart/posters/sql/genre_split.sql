SELECT * FROM split_labels
