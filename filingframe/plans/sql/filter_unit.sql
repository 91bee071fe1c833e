SELECT * FROM num WHERE uom = 'USD'
