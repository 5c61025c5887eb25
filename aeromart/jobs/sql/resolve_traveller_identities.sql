-- uses: clean_passengers
WITH RECURSIVE spelt AS (
    SELECT first_name, last_name, dob, count(*) AS bookings, min(record_id) AS id
    FROM clean_passengers
    WHERE first_name <> '' AND last_name <> '' AND dob <> DATE '1900-01-01'
    GROUP BY ALL
), folded AS (
    -- DuckDB lower-cases letter by letter; Unicode has rules of its own for the dotted I and a final sigma.
    SELECT id, dob, [
        lower(regexp_replace(replace(trim(n, ' '), 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
        FOR n IN [first_name, last_name]
    ] AS names
    FROM spelt
), candidates AS (
    SELECT a.id, b.id AS other, a.names[2] AS x, b.names[2] AS y
    FROM folded a JOIN folded b ON a.dob = b.dob AND a.names[1] = b.names[1]
    UNION ALL
    SELECT a.id, b.id, a.names[1], b.names[1] FROM folded a JOIN folded b ON a.dob = b.dob AND a.names[2] = b.names[2]
), links AS (
    SELECT id, other FROM candidates
    WHERE x = y OR list_bool_or([
        x[:i - 1] = y[:i - 1] AND (x[i + 1:] = y[i + 1:] OR x[i + 1:] = y[i:] OR x[i:] = y[i + 1:])
        FOR i IN range(1, length(x) + 2)
    ])
), reached(id, other) AS (
    SELECT id, id FROM spelt
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT first_name, last_name, dob, bookings, min(other) AS person_id, count(*) AS spellings
FROM spelt JOIN reached USING (id)
GROUP BY ALL
