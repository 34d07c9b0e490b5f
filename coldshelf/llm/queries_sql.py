"""DuckDB reference SQL for `queries`. Reports not expressible in SQL are tested against brute-force implementations."""

# Escaping adds one character per control string, and one for a control string prefix at the end of a text.
_ESCAPE_PATTERN = r"␛|<\||</?s>|\[/?INST\]|<(/?s?)$|\[/?(I(N(ST?)?)?)?$"

CONVERSATION_DIGESTS_SQL = f"""
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text))
           AS turns_sha256,
       sum(length(trained))::BIGINT AS loss_chars,
       sha256(string_agg(trained, '' ORDER BY turn NULLS FIRST, role, text)) AS loss_sha256,
       sum(length('<|turn|>' || role || '<|body|>' || text || '<|end|>')
           + len(regexp_extract_all(role, '{_ESCAPE_PATTERN}'))
           + len(regexp_extract_all(text, '{_ESCAPE_PATTERN}')))::BIGINT AS formatted_chars
FROM (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
           if(role = 'assistant', coalesce(text, ''), '') AS trained
    FROM conversations
)
GROUP BY conv_id
"""
