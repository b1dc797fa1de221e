-- uses: judged_responses
SELECT response_id, symbol, status, reason FROM judged_responses WHERE source = 'alpha_vantage'
