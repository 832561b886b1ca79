-- Active questions that mention carts in text or tags, whatever the case; null lists become empty.
SELECT question_id, question_text, topic, age_group, level, question_type, tags,
       COALESCE(discussion_points, []) AS discussion_points, COALESCE(follow_up_questions, []) AS follow_up_questions,
       is_favourite, created_at
FROM questions
WHERE is_active AND (contains(lower(question_text), 'carts') OR contains(lower(tags), 'carts'))
