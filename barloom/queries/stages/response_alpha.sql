-- uses: judged_responses
SELECT response_id, symbol, http_status, payload FROM judged_responses WHERE source = 'alpha_vantage'
