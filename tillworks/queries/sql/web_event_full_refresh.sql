select * exclude (loaded_at, place) from ${_event_copies} where place = 1
