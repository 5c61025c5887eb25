-- uses: stream_airport_status_board
SELECT d.airport_code, d.flight_date, d.departures, d.delayed, sum(w.departures)::BIGINT AS departures_7d,
       sum(w.delayed)::BIGINT AS delayed_7d, delayed_7d / departures_7d AS delay_rate_7d
FROM stream_airport_status_board d
JOIN stream_airport_status_board w
  ON w.airport_code = d.airport_code AND w.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY 1, 2, 3, 4
