WITH qualified AS ($wide_qualified)
SELECT *, similarity::VARCHAR || '%' AS similarity_text FROM ($result_rows)
