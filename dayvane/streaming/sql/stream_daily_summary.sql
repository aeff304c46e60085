-- At its end the stream has stored the batch summary.
${daily_summary}
