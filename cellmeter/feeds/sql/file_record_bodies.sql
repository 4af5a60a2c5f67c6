-- Each record of the .csv files as a JSON body named by its file's header.
WITH files AS (
    SELECT file_name,
           list_transform(
               regexp_extract_all(file_text, '(?:[^"\r\n]|"[^"]*")+'),
               lambda line: list_transform(
                   regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))) AS lines
    FROM cdr_files
    WHERE file_name LIKE '%.csv'
)
SELECT file_name,
       if(lower(file_name) LIKE '%voice%', 'voice', 'data') AS feed,
       to_json(map(header, list_resize(cells, len(header)))) AS body
FROM (SELECT file_name, lines[1] AS header, unnest(lines[2:]) AS cells FROM files)
