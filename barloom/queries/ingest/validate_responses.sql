-- uses: judged_responses
SELECT response_id, symbol, source, status, reason FROM judged_responses
