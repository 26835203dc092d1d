SELECT station_id, scope FROM scope_members
