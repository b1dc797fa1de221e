-- uses: judged_responses
SELECT response_id, source, payload FROM judged_responses
