{
    'n_rows': count(*), 'n_null': count(*) - count(COLUMNS(*)), 'n_distinct': count(DISTINCT COLUMNS(*)),
    'n_chars': if(typeof(first(COLUMNS(*))) = 'VARCHAR', coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0), NULL)::BIGINT
}
