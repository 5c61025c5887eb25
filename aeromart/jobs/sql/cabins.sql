SELECT * FROM (VALUES ('Economy', 200), ('First Class', 120), ('Business', 80)) AS t(travel_class, seats)
