SELECT row_no, emp_id, unnest(['salary', 'bonus', 'age', 'years_exp', 'rating']) AS measure,
       unnest([salary, bonus, age, years_exp, if(isnan(rating), NULL, rating)]) AS amount
FROM employees
