-- uses: timed_operations
SELECT * FROM timed_operations WHERE received_at BETWEEN done_at AND done_at + INTERVAL 24 HOURS
