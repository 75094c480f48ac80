select * from ${web_event_full_refresh}
