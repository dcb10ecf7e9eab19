-- with: daily_file_sequence
SELECT pm_id, seq_id, 'B' || card_type || '4366' || printf('%02d', seq_id) || '.UMC' AS name,
       card_type IS NOT NULL AND fbpath IS NOT NULL AND seq_id <= 99
           AND name NOT IN (SELECT fbname FROM request_files) AS usable
FROM card_config JOIN daily_file_sequence USING (pm_id)
