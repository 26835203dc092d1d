SELECT station_id, latitude, longitude, state FROM catalog
