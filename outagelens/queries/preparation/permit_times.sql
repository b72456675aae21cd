-- uses: issue_texts
WITH texts AS (SELECT unnest([issue_text, ptw_returned_at]) AS text FROM issue_texts)
${time_grammar}
