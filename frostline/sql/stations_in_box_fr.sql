SELECT station_id FROM scope_members WHERE scope = 'fr'
