-- uses: replayed_envelopes
SELECT * FROM replayed_envelopes
