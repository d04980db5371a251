SELECT * FROM ticker_messages
