WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang
), occurrences AS (
    SELECT lang, unnest([words[place:place + size - 1] FOR place IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 4) sizes(size)
), frequent AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 10
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM frequent
), scored AS (
    SELECT cuts.lang, cuts.words, a, head.f AS l, rest.f AS r,
        CAST(1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f) AS BIGINT) AS score
    FROM cuts
    JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
), parts AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM frequent WHERE len(words) = 3
), kept AS (
    SELECT scored.*, array_to_string(scored.words, ' ') AS phrase
    FROM scored ANTI JOIN parts ON parts.lang = scored.lang AND parts.words = scored.words AND 100 * f >= 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
