SELECT row_number() OVER (
    ORDER BY employeekey, jobtitle, loginid, departmentid, departmentname, groupname, territoryid,
        firstname, lastname
) AS employee_key, *
FROM (SELECT DISTINCT * FROM employee_stays)
