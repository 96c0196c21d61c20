-- Uses: rfm_scores, segment_labels
FROM rfm_scores JOIN segment_labels USING (r_score, f_score, m_score)
