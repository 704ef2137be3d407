SELECT * FROM metrics WHERE model = 'RandomForest'
