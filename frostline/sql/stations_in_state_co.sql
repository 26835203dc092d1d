SELECT DISTINCT station_id FROM catalog WHERE state = 'CO'
