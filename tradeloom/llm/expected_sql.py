"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from tradeloom.llm.stop_words import STOP_WORDS

_STOP_WORDS = " ".join(STOP_WORDS.values())

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, lang, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS phrase
    FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), by_word AS (
    SELECT doc_id, sum(length(word)) AS chars,
           count_if(NOT regexp_matches(word, '\pL')) AS letterless,
           count_if(regexp_matches(word, '\p{{Lu}}') AND NOT regexp_matches(word, '\p{{Ll}}')) AS shouted,
           count_if(word IN (SELECT unnest(string_split('{_STOP_WORDS} {_STOP_WORDS.title()}', ' ')))) AS stops
    FROM placed GROUP BY doc_id
), counted AS (
    SELECT *, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
           len([1 FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦·][\x20\x09-\x0D]')]) AS bullets,
           len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS ellipses,
           lang IN ('de', 'en', 'es', 'fr') AS known
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN by_word USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN known AND word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'odd_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN 10 * letterless > 3 * n_words THEN 'few_letters' END,
        CASE WHEN 2 * shouted > n_words THEN 'shouting' END,
        CASE WHEN known AND 50 * stops < n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
        CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
        CASE WHEN 10 * bullets > 9 * len(lines) THEN 'bullet_list' END,
        CASE WHEN 10 * ellipses > 3 * len(lines) THEN 'cut_lines' END) AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * part::DOUBLE) FOR part IN embedding] AS vector
    FROM embeddings
    WHERE len([1 FOR part IN embedding IF isfinite(part)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
