SELECT e.businessentityid AS employeekey, e.jobtitle, e.loginid, h.departmentid,
    d.name AS departmentname, d.groupname, s.territoryid, p.firstname, p.lastname
FROM businessentity e
LEFT JOIN businessentity h
    ON h.source_table = 'emp_history' AND h.businessentityid = e.businessentityid
LEFT JOIN saleslookup d ON d.source_table = 'department' AND d.departmentid = h.departmentid
LEFT JOIN saleslookup s
    ON s.source_table = 'salesperson' AND s.businessentityid = e.businessentityid
LEFT JOIN businessentity p ON p.source_table = 'person' AND p.businessentityid = e.businessentityid
WHERE e.source_table = 'employee'
