SELECT file_id, 'B' || stem AS fbname, 'I' || stem AS finame
FROM (SELECT file_id,
             card_type || right(strftime(entdate, '%Y%j'), 4) || printf('%02d', seq_id) || '.UMC'
                 AS stem
      FROM request_files LEFT JOIN card_config USING (pm_id))
