SELECT file_id, count(*) AS fbcount, sum(amount)::BIGINT AS fbamount FROM request_lines GROUP BY ALL
