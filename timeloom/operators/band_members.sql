SELECT * FROM member_rows
