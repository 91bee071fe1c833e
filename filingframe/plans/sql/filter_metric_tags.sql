SELECT * FROM num WHERE tag IN (SELECT tag FROM metric_labels)
