SELECT * FROM num WHERE starts_with(version, 'us-gaap')
