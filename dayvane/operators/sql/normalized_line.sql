-- A raw line with its station in front and its white space collapsed, as an expression.
regexp_replace(
    regexp_replace(file_name, '-[0-9]{4}(\.gz)?$', '') || ' ' || value, '[ \t\n\v\f\r]+', ' ', 'g'
)
