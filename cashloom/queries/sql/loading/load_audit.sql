-- with: route_layouts, scan_cp866_files, accepted_details, quarantine_rejects
SELECT path,
       (SELECT count(*) FROM scan_cp866_files s WHERE s.path = r.path) AS lines_read,
       (SELECT count(*) FROM scan_cp866_files s WHERE s.path = r.path AND is_header) AS headers,
       (SELECT count(*) FROM accepted_details a WHERE a.path = r.path) AS loaded,
       (SELECT count(*) FROM quarantine_rejects q WHERE q.path = r.path AND kind = 'bad') AS bad,
       (SELECT count(*) FROM quarantine_rejects q
        WHERE q.path = r.path AND kind = 'discard') AS discarded,
       (SELECT coalesce(sum(a.amount), 0)::DECIMAL(18, 2) FROM accepted_details a
        WHERE a.path = r.path) AS amount,
       CASE WHEN path NOT IN (SELECT path FROM scan_cp866_files WHERE is_header) THEN 'failed'
            WHEN path IN (SELECT path FROM quarantine_rejects WHERE kind = 'bad') THEN 'warning'
            ELSE 'clean' END AS outcome
FROM route_layouts r
WHERE action = 'load'
