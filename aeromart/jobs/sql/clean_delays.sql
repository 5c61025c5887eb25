SELECT record_id, load_nbr, delay_code, description FROM delay_feed
