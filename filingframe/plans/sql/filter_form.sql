SELECT * FROM sub WHERE form = '10-K'
