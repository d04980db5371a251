-- uses: message_texts
SELECT msg_offset, text AS json FROM message_texts
