-- The label of each of the 125 combinations of scores: that of the first rule whose ranges hold them.
SELECT r_score, f_score, m_score, arg_min(label, priority) AS segment
FROM range(1, 6) AS r(r_score), range(1, 6) AS f(f_score), range(1, 6) AS m(m_score), (VALUES
    (1, 'Champion', 4, 5, 4, 5, 4),
    (2, 'Fidele', 1, 5, 4, 5, 3),
    (3, 'Perdu', 1, 2, 1, 2, 1),
    (4, 'A risque', 1, 2, 1, 5, 1),
    (5, 'En developpement', 1, 5, 1, 5, 1)
) AS rules(priority, label, r_low, r_high, f_low, f_high, m_low)
WHERE r_score BETWEEN r_low AND r_high AND f_score BETWEEN f_low AND f_high AND m_score >= m_low
GROUP BY ALL
