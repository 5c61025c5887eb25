-- uses: flown_routes
WITH RECURSIVE waves(from_airport, legs, newly_reached, reached) AS (
    SELECT DISTINCT origin, 0, [origin], [origin] FROM flown_routes
    UNION ALL
    SELECT from_airport, legs + 1, list(DISTINCT destination), reached || list(DISTINCT destination)
    FROM (SELECT *, unnest(newly_reached) AS origin FROM waves) JOIN flown_routes USING (origin)
    WHERE NOT list_contains(reached, destination)
    GROUP BY from_airport, legs, reached
)
SELECT from_airport, unnest(newly_reached) AS to_airport, legs FROM waves WHERE legs > 0
