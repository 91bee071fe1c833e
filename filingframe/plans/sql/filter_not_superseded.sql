SELECT * FROM sub WHERE prevrpt = 0
