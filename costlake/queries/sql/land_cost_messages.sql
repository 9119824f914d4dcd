-- uses: landable_messages
SELECT * FROM landable_messages QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY object_name)
