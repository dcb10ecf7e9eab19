-- with: pending_lines
-- Each postable line as the stretch from p0 to p1 of all that its customer pays.
SELECT *, p1 - amount AS p0
FROM (SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY file_id, line_num) AS p1
      FROM pending_lines
      WHERE responsible AND amount >= 0)
