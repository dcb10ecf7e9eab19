-- Every line of every landed file. The three strings are the CP866 characters from byte 128 up.
WITH charset AS (
    SELECT 'АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯабвгдежзийклмноп'
        || '░▒▓│┤╡╢╖╕╣║╗╝╜╛┐└┴┬├─┼╞╟╚╔╩╦╠═╬╧╨╤╥╙╘╒╓╫╪┘┌█▄▌▐▀'
        || 'рстуфхцчшщъыьэюяЁёЄєЇїЎў°∙·√№¤■' || chr(160) AS high
), bytes AS (
    SELECT path, list_transform(regexp_extract_all(hex(content), '..'),
                                lambda digits: CAST('0x' || digits AS INT)) AS codes
    FROM landing_files
    WHERE octet_length(content) > 0
), texts AS (
    SELECT path, array_to_string(list_transform(
        codes, lambda code: IF(code < 128, chr(code), substr(high, code - 127, 1))), '') AS text
    FROM bytes, charset
), split AS (
    SELECT path, regexp_split_to_array(regexp_replace(text, '\r?\n$', ''), '\r?\n') AS lines
    FROM texts
)
SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM split
