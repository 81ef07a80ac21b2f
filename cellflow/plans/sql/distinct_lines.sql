-- Distinct line values of all document files.
SELECT DISTINCT line FROM doc_lines
