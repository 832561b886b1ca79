-- The oldest document of each normalized text.
WITH k AS (SELECT *, lower(regexp_replace(text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM documents)
SELECT doc_id, text, lang, source, n_chars FROM k QUALIFY doc_id = MIN(doc_id) OVER (PARTITION BY t)
