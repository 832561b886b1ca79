-- Active questions in all, favourites, and by topic, age group, level and type.
SELECT 'total' AS dimension, NULL::VARCHAR AS category, COUNT(*) FILTER (WHERE is_active) AS entries FROM questions
UNION ALL SELECT 'favourites', NULL, COUNT(*) FILTER (WHERE is_active AND is_favourite) FROM questions
UNION ALL SELECT 'topic', topic, COUNT(*) FILTER (WHERE is_active) FROM questions GROUP BY topic
UNION ALL SELECT 'age_group', age_group, COUNT(*) FILTER (WHERE is_active) FROM questions GROUP BY age_group
UNION ALL SELECT 'level', level, COUNT(*) FROM questions WHERE is_active GROUP BY level
UNION ALL SELECT 'type', question_type, COUNT(*) FROM questions WHERE is_active GROUP BY question_type
