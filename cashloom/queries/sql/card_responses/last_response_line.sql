-- with: read_response_file
SELECT * FROM read_response_file WHERE times_listed > 1
