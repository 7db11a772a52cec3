SELECT title, rto, brand, fuel, "count", "month", "year", batch_id FROM loaded_facts
