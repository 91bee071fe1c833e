SELECT l.cik, l.tag, l.ddate, m.metric FROM latest_rows l JOIN metric_labels m ON m.tag = l.tag
